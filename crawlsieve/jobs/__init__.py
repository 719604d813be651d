"""Jobs that write their results to the given locations and can be rerun after an interruption."""
