"""Models trained on attributed user activity."""
