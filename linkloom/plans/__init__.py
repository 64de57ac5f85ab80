"""Query plan utilities shared by operators: checkpointing, salted joins, ordering and quantiles."""
