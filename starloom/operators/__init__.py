"""Reusable, skew-resistant DataFrame operators. None concentrates a hot key's rows in a single task."""
