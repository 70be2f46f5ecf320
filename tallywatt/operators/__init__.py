"""Billing rules and analyses, implemented as DataFrame transformations."""
