"""Column expressions for billing rules, dates and text. All are evaluated in the JVM."""
