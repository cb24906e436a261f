"""Column expressions that run in the JVM and are independent of the session's ANSI mode and time zone."""
