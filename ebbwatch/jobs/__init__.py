"""Batch jobs: each writes its outputs to the paths it is given."""
