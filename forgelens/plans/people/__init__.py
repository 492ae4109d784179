"""Contributor analytics: workload distribution, retention and identity resolution."""
