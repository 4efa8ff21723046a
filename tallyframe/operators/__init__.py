"""DataFrame transformations shared by the jobs, reports, audits and models."""
