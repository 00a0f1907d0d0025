"""Column-level helpers: batch reduction, hashing, calendar attributes and ids."""
