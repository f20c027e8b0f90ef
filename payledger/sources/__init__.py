"""Table sources and sinks: input tables, the model store and workbooks."""
