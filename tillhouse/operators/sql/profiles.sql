-- uses: newest_profiles
SELECT * FROM newest_profiles WHERE NOT conflict
