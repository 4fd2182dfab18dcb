"""Column expressions that use only built-in Spark functions and therefore run in the JVM."""
