"""Jobs that apply the change feed's direct write statements to the stored tables."""
