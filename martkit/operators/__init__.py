"""DataFrame-to-DataFrame operators: staging, merges, upserts and checks."""
