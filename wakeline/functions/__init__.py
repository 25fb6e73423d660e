"""Column expressions for JSON, numbers, times, column types and DDL. All of them run in the JVM."""
