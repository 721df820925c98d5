"""Column expressions shared by the operators: pure, JVM-side and codegen-friendly."""
