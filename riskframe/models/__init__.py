"""Training, persistence and scoring for the risk and claim models."""
