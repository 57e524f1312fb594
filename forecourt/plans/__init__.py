"""End-to-end batch jobs, which wire sources, operators and sinks together."""
