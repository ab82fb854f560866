"""Row-by-row reference implementations of the order-dependent jobs, in plain Python."""
