"""Column expressions that never raise on invalid data and do not depend on the session time zone or ANSI mode."""
