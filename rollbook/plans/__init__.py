"""Jobs that connect the pipeline stages to their inputs and outputs."""
