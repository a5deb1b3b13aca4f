"""Tables maintained by upserts, in contrast to the append-only nightly jobs."""
