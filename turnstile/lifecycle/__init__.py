"""Pass activation and deactivation rules, and the resulting audit history."""
