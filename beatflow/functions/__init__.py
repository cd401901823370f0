"""Column expressions used by the operators; all run inside the JVM except
the scientific-notation formatter, which is an Arrow-batched pandas UDF."""
