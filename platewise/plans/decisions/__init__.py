"""What-if analyses and recommendations for flagged dishes."""
