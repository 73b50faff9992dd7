"""The exercise catalog: metadata files, manifests and the requests that change them."""
