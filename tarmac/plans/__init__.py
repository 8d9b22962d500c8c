"""Airline contracts, report builders, the monthly billing run and its sink."""
