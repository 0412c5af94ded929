"""Column expressions for titles, prices, dates and posts. All of them run in the JVM."""
