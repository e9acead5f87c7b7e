"""DataFrame → DataFrame operators: the metric tables and the analyses built on them."""
