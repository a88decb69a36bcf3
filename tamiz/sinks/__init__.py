"""Writers that commit their output atomically, so that any job can be interrupted and rerun."""
