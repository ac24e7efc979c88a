"""The job registry and the pipelines that chain jobs together."""
