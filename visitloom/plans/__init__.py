"""Query patterns that handle data skew, where one key accounts for a large share of the rows."""
