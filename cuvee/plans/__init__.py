"""Jobs that combine the operators with warehouse tables, the run log and the model registry."""
