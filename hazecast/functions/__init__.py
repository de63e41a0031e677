"""Column expressions. None of them runs a job or depends on the session's time zone."""
