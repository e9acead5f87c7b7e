"""Text-corpus operators for preparing training data: filters, near-duplicate joins, mixing and token files."""
