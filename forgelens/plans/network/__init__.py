"""Network analysis of repositories linked by shared contributors and commits."""
