"""Training-data operators: screening, de-duplication, decontamination, mixing, sharding and archiving."""
