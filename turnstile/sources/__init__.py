"""Read tables and feeds, and publish job output."""
