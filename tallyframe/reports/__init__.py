"""Exact election reports: round comparisons, races, turnout, deputies, timelines and geography."""
