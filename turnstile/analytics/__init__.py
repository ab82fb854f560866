"""Attendance, retention, sales and class utilization metrics."""
