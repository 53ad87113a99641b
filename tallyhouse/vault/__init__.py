"""The Data Vault: four hubs, a link and a satellite, fully rebuilt from each silver snapshot."""
