"""The booking, shop star and video trending pipelines and their reports."""
