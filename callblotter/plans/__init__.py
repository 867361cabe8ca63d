"""Query plan utilities for controlling expression evaluation, broadcasting and checkpointing."""
