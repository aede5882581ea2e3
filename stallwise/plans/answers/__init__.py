"""Load saved JSON API responses from a directory into one flat table per response kind."""
