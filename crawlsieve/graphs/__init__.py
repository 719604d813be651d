"""Graph algorithms implemented as iterative joins over (``src``, ``dst``) edge DataFrames."""
