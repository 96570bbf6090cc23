"""DataFrame operators: cleaning, masking, checks, lookups, repairs and reports."""
