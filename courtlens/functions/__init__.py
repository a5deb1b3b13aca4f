"""Column expressions that parse and label source strings. All use Spark built-ins and never raise."""
