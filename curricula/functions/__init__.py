"""Column expressions.  Each helper takes and returns a ``Column`` and runs
inside the JVM (whole-stage codegen) unless its docstring says otherwise."""
