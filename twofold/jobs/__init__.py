"""End-to-end jobs. Each checkpoints its stages to an output folder and resumes from there after an interruption."""
