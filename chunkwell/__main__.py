from chunkwell.cli import main

main()
