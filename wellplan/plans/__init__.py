"""The planned-well jobs, built from the general operators."""
