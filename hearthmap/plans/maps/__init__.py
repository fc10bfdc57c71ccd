"""Jobs that compute what the map pages show: markers, clusters, cards, badges and exports."""
