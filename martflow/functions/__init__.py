"""Column-expression helpers; all run JVM-side inside whole-stage codegen."""
