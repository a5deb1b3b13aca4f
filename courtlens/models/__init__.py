"""Prediction, regression and scoring models. Input rows are pre-aggregated in Spark before training."""
