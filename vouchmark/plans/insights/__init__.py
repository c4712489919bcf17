"""Referral program analytics for dashboards, club managers and finance."""
