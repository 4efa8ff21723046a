"""Column expressions whose results do not depend on ANSI mode or the session time zone."""
