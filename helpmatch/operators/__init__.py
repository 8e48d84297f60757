"""The service's reports, scores, audits and table updates."""
