"""Column expressions. They all run inside the JVM and none of them starts a job."""
