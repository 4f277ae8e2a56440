"""Scoring models trained on the billing tables to target reminders, goodwill and checks."""
