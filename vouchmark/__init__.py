"""Audit the rewards of a member referral program with Spark."""

__version__ = "0.1.0"
