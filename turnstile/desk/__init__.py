"""Batch jobs for front-desk requests: check-ins, pass activations, sign-ups and class bookings."""
