"""Record linkage: identifying records that refer to the same parcel."""
