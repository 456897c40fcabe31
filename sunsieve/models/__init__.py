"""Statistical estimates and learned baselines for writing and tuning validation rules."""
