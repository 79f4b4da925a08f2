"""Column expressions shared by the jobs. All are Spark built-ins and run inside the JVM."""
