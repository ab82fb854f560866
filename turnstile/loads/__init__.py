"""Load new rows from uploaded files into the stored tables."""
