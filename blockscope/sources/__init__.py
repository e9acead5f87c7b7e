"""Sources: saved node responses, landing-area export files and downloaded market files."""
