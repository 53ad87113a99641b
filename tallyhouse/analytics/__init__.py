"""Analyses of offence counts by location, offence type and time."""
