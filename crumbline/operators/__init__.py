"""DataFrame-in, DataFrame-out operators for the bakery's reports."""
