-- uses: slice_areas
SELECT * FROM slice_areas WHERE slice_kind != 'model'
